"""Water utility analytics, implemented as DataFrame transformations."""
