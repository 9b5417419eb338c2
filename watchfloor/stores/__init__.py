"""State persisted across runs. A store commits each named batch atomically and exactly once."""
