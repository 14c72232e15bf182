"""Writers for the lake's outputs. An interrupted write leaves the previous output intact."""
