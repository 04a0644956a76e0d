"""Column expressions: time, weather, JSON, text, geometry and the message codec."""
