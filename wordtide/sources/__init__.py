"""Sources of lines and records: files, sockets, topics, a data generator and captures."""
