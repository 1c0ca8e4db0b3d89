"""DataFrame-to-DataFrame transforms; no I/O happens here."""
