"""The layered models as DataFrame transformations: staging, states, marts and lookups."""
