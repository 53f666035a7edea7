"""CPU counter reports: utilisation over time, contention and capacity."""
