"""Structured Streaming jobs over the hit topic: validation, geolocation, event-time
windows with a lateness bound, sessions, publishing and restarts from checkpoints."""
