FROM visit_spine
