"""Tables maintained by streaming queries and incremental loads of invoice lines."""
