"""Sales volume, velocity and basket analysis for planning each facility's assortment."""
