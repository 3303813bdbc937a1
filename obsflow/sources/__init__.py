"""Sources and sinks: table folders, landed responses, the location list and fetching."""
