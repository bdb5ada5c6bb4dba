"""Data quality checks for input defects, the rows dropped because of them, and issues that pass validation."""
