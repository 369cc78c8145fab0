"""Record matching and entity resolution. All matching uses key-based joins to avoid all-pairs comparisons."""
