"""The warehouse jobs as DataFrame transforms."""
