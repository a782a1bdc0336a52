"""Generic DataFrame operators for star schemas; nothing here knows about graduates."""
