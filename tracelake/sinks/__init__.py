"""Writers for tables, per-host text logs and reports."""
