"""Incremental versions of the controls over export files as they arrive."""
