"""I/O for CSV drops, raw tables, transactional table directories and scratch space."""
