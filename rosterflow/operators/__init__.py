"""The service's data processing logic, expressed as DataFrame transformations.

Operators expect deduplicated commands, saves and chat turns, as returned by ``sources.tables``.
"""
