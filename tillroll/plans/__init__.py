"""Business logic, defined once as DataFrame plans shared by jobs, reports and streams."""
