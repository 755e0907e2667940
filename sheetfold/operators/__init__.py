"""DataFrame -> DataFrame operators over cell grids and fact tables."""
