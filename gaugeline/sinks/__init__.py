"""Named, append-only sinks with a declared schema: tables, CSV and text folders, and topics."""
