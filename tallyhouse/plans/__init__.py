"""Pipeline orchestration: load order, atomic publishing and run logging."""
