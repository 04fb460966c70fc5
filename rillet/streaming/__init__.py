"""Event time, windowed aggregates, stateful operators, sinks and runners for Structured
Streaming.  The windowed operators accept batch DataFrames too."""
