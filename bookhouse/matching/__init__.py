"""Entity resolution for bookings, files, locations and venues."""
