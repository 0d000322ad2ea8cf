"""Derived views of the stored links: reversed links, canonical pairs, tagged records and exports."""
