SELECT reading_id,
       (pm - min(pm) OVER ())
           / nullif(max(pm) OVER () - min(pm) OVER (), 0) AS pm,
       (ambient - min(ambient) OVER ())
           / nullif(max(ambient) OVER () - min(ambient) OVER (), 0) AS ambient,
       (coolant - min(coolant) OVER ())
           / nullif(max(coolant) OVER () - min(coolant) OVER (), 0) AS coolant,
       (motor_speed - min(motor_speed) OVER ())
           / nullif(max(motor_speed) OVER () - min(motor_speed) OVER (), 0) AS motor_speed,
       (torque - min(torque) OVER ())
           / nullif(max(torque) OVER () - min(torque) OVER (), 0) AS torque,
       (u_d - min(u_d) OVER ())
           / nullif(max(u_d) OVER () - min(u_d) OVER (), 0) AS u_d,
       (u_q - min(u_q) OVER ())
           / nullif(max(u_q) OVER () - min(u_q) OVER (), 0) AS u_q,
       stator_yoke
FROM motor_readings
