"""DataFrame-to-DataFrame operators: rule handling, frames, alarms, metrics and points."""
