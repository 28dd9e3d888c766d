"""Natural-language answers and reports. Figures are always computed first, then inserted into the text."""
