"""Sources and sinks: tables, change topics, text files and JDBC."""
