"""Dataset plans: pure DataFrame transforms for the bronze, silver and gold
layers and the analytical reports built on them.  They serve batch refreshes
and streaming micro-batches alike."""
