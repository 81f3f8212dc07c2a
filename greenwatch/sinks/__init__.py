"""Writers for stored outputs."""
