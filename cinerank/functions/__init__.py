"""Column expressions over fetched text: HTML fragments, JSON payloads, links."""
