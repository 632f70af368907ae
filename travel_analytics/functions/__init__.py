"""Column functions that convert raw arrival-record fields."""
