"""Business reports over the events and the snapshot history."""
