"""Named queries over a data folder, and the jobs that persist history and the mart."""
