"""Column-level helpers shared by the operators: time, JSON and ordered scans."""
