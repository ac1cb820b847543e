"""SVG figures. Spark aggregates the data into plot marks, and executors render and write the files."""
