"""The six bike rebalancing KPIs, and the views, dashboard and reports built on them."""
