"""Jobs that read from and write to storage. Run them with ``python -m shelfcast``."""
