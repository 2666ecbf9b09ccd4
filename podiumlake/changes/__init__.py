"""Change data capture (CDC): source merges, release diffs and daily history."""
