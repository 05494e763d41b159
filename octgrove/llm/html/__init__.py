"""Main text extraction from HTML by per-host wrapper induction; ``extraction`` is the entry point."""
