"""Reports for controllers, analysts and auditors. All take DataFrames unioned across ledgers."""
