"""Jobs that compose the operators into whole tables, and the reports that check them."""
