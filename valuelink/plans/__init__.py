"""Football business logic as DataFrame transformations. The jobs handle all I/O."""
