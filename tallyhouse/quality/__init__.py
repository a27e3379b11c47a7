"""Data quality reports. They report issues without failing the job."""
