"""Low-cost approximate aggregations using mergeable sketches, each with a documented error."""
