"""Table readers with declared schemas, CSV sources and sinks, page scans."""
