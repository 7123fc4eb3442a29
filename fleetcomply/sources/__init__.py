"""Sources and sinks: table reads, the table registry, SQL, CSV and roster files, JSON
outputs, delivery to the compliance service and the keyed snapshot."""
