"""Table specifications, readers of stored and landed data, JSON staging and
the warehouse folder that loads write to."""
