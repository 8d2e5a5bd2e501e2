"""Query plans over the compliance tables, as DataFrame-to-DataFrame functions."""
