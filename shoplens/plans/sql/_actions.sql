-- Shared by the reports on visitors' journeys: actions with a time, their kind, and the ids they name.
timed AS (SELECT *, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                         WHEN order_category_ids <> '' THEN 'order' WHEN pay_category_ids <> '' THEN 'pay' END AS kind
          FROM visit_action WHERE action_time IS NOT NULL)
