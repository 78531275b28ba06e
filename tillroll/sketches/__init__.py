"""Approximate metrics from mergeable, bounded-size sketches. Only the sketches are shuffled."""
