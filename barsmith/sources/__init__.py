"""Sources: stored tables, object listings, raw CSV text and bar scans."""
