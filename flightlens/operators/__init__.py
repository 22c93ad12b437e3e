"""DataFrame -> DataFrame building blocks: traffic, weighted delays, rankings,
trip legs, result diffs and keyed serving tables."""
