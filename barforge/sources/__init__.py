"""Sources and sinks: landed CSV lines, the candle archive, exchange responses, the feature table."""
