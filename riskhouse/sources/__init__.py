"""Sources and sinks: raw tables, landed CSV deliveries, the index feed, stored tables."""
