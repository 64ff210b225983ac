"""Sources and sinks: table scans, payload unwrapping, delimited files, report writers."""
