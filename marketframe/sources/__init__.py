"""Read instrument lists and bars from files, tables and remote vendors."""
