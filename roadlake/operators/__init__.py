"""DataFrame algorithms that Spark lacks, designed so that no skewed group lands in a single task."""
