"""Stay mix reports by geography, segment, temperature, time and user-defined bands."""
