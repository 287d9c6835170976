"""The history report and the baseline tables that initialise live jobs."""
