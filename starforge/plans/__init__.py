"""Plans over the bank's change logs: the warehouse loads, reports, audits
and the jobs built on them."""
