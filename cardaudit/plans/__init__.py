"""The three controls and their reports, as lazy plans over the landed exports."""
