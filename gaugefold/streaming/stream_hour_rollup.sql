FROM owned_hours
