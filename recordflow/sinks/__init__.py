"""Writers: record topics, tables and text files."""
