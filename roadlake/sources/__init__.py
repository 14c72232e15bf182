"""Readers and parsers for the lake's inputs. All schemas are explicit rather than inferred."""
